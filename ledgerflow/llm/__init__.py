"""Training-data operators over a table of documents.

Every module takes a DataFrame of documents and returns DataFrames; ``jobs``
applies the operators to the tables of a folder.  Nothing else in the library
depends on this package.
"""
