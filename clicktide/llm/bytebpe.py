"""A byte-level BPE tokenizer file of the ``tokenizers`` library, for text columns."""

from __future__ import annotations

from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

from clicktide.llm.units import PieceEncoder
from clicktide.llm.wordhash import SPACE_BYTES


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level BPE writes for each byte of two-byte characters."""
    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    letters = {}
    for char in map(chr, range(0x80, 0x800)):
        letters.update(zip(char.encode(), level.pre_tokenize_str(char)[0][0]))
    return letters


@lru_cache(maxsize=2)
def byte_bpe_encoder(path: str) -> PieceEncoder:
    """Encoder of the tokenizer file at ``path``, one per Python worker.

    Strings of added tokens such as ``<|endoftext|>`` that occur in a text
    become the id of the token, as the library has it.  A piece that is one word
    of letters is a single pre-token, so it goes straight to the BPE model; all
    others take the library's full path.
    """
    tokenizer = Tokenizer.from_file(path)
    model, letters = tokenizer.model, _byte_letters()
    tokens = tokenizer.get_added_tokens_decoder().values()
    if any(t.single_word or t.lstrip or t.rstrip for t in tokens):
        raise ValueError(f"{path} has added tokens that depend on the text around them")
    added = {t.content for t in tokens}

    def encode(pieces: list[str]) -> list[list[int]]:
        out: list = [None] * len(pieces)
        rest = []
        for i, piece in enumerate(pieces):
            word = piece[1:] if piece[0] == " " else piece
            if piece not in added and word.isalpha() and max(word) < "ࠀ":
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(letters)
                out[i] = [t.id for t in model.tokenize("Ġ" + word if piece[0] == " " else word)]
            else:
                rest.append(i)
        for i, e in zip(rest, tokenizer.encode_batch([pieces[i] for i in rest], add_special_tokens=False)):
            out[i] = e.ids
        return out

    return PieceEncoder(encode, SPACE_BYTES, marks_apart=True, whole=sorted(added))
