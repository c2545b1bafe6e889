"""Generic DataFrame operators that are independent of business logic and tolerate heavy key skew."""
