"""Operators for preparing language-model training text at cluster scale.

Every operator takes DataFrames and column names and returns a DataFrame.
``queries`` applies each one to a folder of input tables. Jobs that run Python
on executors need this package there (``--py-files``).

Rules that hold for every operator here:

- Only the named columns are read; other columns, whatever their names, are
  ignored, and an empty table gives an empty result.
- A null text counts as the empty text.
- Words are runs of bytes other than space and 0x09-0x0D; only A-Z is
  lower-cased.
"""
