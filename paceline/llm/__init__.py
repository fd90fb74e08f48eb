"""Text corpus preprocessing for language-model training.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Extra columns in any
input are ignored by reports and passed through by filters, regardless of their names. Texts are
always processed in full, without truncation.
"""
