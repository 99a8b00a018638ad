"""Jobs over a folder of Parquet tables: each is a function of
``(spark, data_dir)`` that returns a DataFrame, writing its side outputs and
stream state under the shared checkpoint folder."""
