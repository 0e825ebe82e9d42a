"""Operators for preparing language-model training text.

Every operator takes a DataFrame with a text column and returns a DataFrame;
``quipu.llm.queries`` applies each of them to a folder of tables.
"""
