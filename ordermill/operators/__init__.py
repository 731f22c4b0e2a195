"""Domain-agnostic DataFrame operators. Each handles data skew, where one hot key holds a large share of the rows."""
