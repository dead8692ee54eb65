"""Runnable jobs: each reads the tables of a data folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir)``.  Jobs that write layer
tables put them in a new folder under the session's shared checkpoint folder
(see ``clicktide.session.run_folder``) and return what they wrote, read back.
"""
