"""Readers for source tables, input files and databases.

Text and archives are read in two steps. They are first loaded as numbered *records*, from either a table or
a folder. A parser then adds their fields and a `problem` column, which is null if the record parsed successfully.
"""
