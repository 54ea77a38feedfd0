"""Text corpus preparation for language-model training: filtering, deduplication, scoring, formatting and mixing.

Document operators expect an integer ``doc_id`` column and a string ``text`` column. The rest of tillgate does not
depend on this package.
"""
