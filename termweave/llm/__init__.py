"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its method in its docstring; ``queries``
applies the operators to the tables of a folder. Nothing else in the library
imports this package.

Common conventions: a null text counts as empty; tables may be empty; rows may
repeat; columns an operator does not know are carried along or ignored, also
when their names equal those of the operator's results (the results win).
"""
