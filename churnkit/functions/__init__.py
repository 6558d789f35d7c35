"""Column expressions shared by the operators: flags, ratios, money sums, time parsing."""
