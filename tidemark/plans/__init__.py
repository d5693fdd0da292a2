"""Jobs that read a folder of tables and compose the operators into one plan each."""
