"""The jobs. Each public query function takes ``(spark, data_dir)`` and returns a DataFrame;
builders take and return DataFrames so stages compose into one plan or materialise between
runs."""
