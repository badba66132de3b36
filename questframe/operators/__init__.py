"""Generic DataFrame operators that take column names and do not depend on any particular table's schema."""
