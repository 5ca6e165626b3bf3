"""Affinity analysis: market baskets, category purchase sequences and household linkage."""
