"""Exact Jaccard similarity join of documents on word shingles, using universe partitioning.

``segments`` partitions each set and computes signatures, ``candidates`` indexes and probes them,
``verification`` compares the candidates word by word, and ``join`` combines the three stages.
"""

from platewise.llm.jaccard.join import drop_near_copies, similar_groups, similar_pairs

__all__ = ["drop_near_copies", "similar_groups", "similar_pairs"]
