"""Checks of the library: reference SQL, brute force, hand-made edge cases, plans."""
