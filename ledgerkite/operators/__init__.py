"""Generic DataFrame operators: cleaning, profiling, descriptive statistics, ranks and tests."""
