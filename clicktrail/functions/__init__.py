"""Column expressions shared by the operators: dates, parameters, URLs, labels and ordering."""
