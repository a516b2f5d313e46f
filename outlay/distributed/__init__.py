"""Distributed primitives that give exact results and balanced partitions under data skew."""
