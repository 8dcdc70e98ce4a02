"""Whole report jobs: load the relations, run the operators, write the results."""
