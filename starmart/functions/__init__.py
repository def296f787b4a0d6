"""Column expressions shared by the operators: space-only stripping, strict
number and flag parsing, exact decimal means and shares."""
