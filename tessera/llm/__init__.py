"""Building blocks for preparing text that language models are trained on.

Every module holds one operator with its own general interface; ``queries`` binds the operators
to the tables of a folder.
"""
