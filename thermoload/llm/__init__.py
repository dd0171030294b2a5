"""Operators for preparing large text corpora for language-model training.

Each module holds one operator; ``words`` and ``store`` are shared helpers.
Nothing else in the library depends on this package.
"""
