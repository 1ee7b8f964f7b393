"""Column expressions for cleaning, money and dates. All are built in: none of them is a UDF."""
