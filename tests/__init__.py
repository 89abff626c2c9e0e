"""Library test suite. All rows generated by the tests are synthetic."""
