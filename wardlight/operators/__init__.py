"""Generic DataFrame operators that are independent of the raw table schemas."""
