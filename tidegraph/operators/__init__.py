"""DataFrame-to-DataFrame operators. Each takes column names or expressions and
returns a new DataFrame, so jobs compose them with ``df.transform``."""
