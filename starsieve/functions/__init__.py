"""Column expressions for number and text parsing, verdict messages and rule-based classifiers."""
