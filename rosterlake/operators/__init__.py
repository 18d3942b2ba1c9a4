"""Generic DataFrame operators, independent of the staff, leave and message domains."""
