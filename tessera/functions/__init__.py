"""Column expressions shared by the analyses: tokens, scores, age bands, UTC calendar fields,
exact money, rounding for reports and person boxes."""
