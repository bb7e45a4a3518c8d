"""DataFrame operators.  Each takes and returns DataFrames and chains with ``DataFrame.transform``."""
