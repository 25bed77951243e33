"""Text preprocessing for language-model training: filtering, deduplication, decontamination, redaction and packing.

Operators read `doc_id` and `text` from documents, or `page_id`, `url` and `html` from pages. Other columns never
affect the result, regardless of their names: reports drop them, and filters pass them through unchanged.
Nothing else in wickline depends on this package.
"""
