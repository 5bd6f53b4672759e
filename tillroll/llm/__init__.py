"""Operators that prepare documents, pages and conversations as language-model training data.

Each module holds one operator as DataFrame -> DataFrame functions and says in
its docstring what null, empty and repeated rows give. ``queries`` applies the
operators to the stored tables.
"""
