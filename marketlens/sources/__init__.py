"""Reading raw inputs by column name and storing tables as Parquet."""
