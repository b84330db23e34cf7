"""Corpus preparation for language-model training: one module per operator.

``queries`` applies each operator, with its standard parameters, to the
tables of one folder.
"""
