"""Jobs over a folder of tables, and the expected-result SQL used to test them."""
