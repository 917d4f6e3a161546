"""DataFrame-to-DataFrame operators.

Documents have ``doc_id`` and ``text``; records have ``record_id`` and ``label``; points have a unique ``id`` and a
valid ``vec`` (see :func:`farflung.operators.points.as_points`). Operators that take ``keys`` process all groups at
once and treat null as a regular key value. Ties are broken by the smallest id, or by code-point order for strings.
"""
