"""Column expressions: business predicates, money, calendar periods and display text."""
