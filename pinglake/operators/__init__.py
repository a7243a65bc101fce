"""DataFrame transformations.

``skew``, ``ordered`` and ``graphs`` are general-purpose operators that tolerate heavily skewed keys. The other
modules apply them to feeds, pings and security logs.
"""
