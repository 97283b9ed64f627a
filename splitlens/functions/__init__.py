"""Column expressions used inside the operators: dates, distribution tails, random draws."""
