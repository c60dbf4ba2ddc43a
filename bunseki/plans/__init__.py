"""Named jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

A job binds the library's operators to the tables of the survey, purchase-log,
review and trial workload (``purchase_log``, ``member_profiles``,
``survey_responses``, ``conjoint_ratings``, ``trial_measurements``,
``review_texts``, ``lexicon``), one Parquet file each under ``data_dir``.
"""
