"""Column-level functions: text cleaning, typing and rule-criterion tests."""
