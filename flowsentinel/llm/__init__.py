"""Operations for preparing text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` has the
thin (spark, folder) entry points that apply them to whole tables.
"""
