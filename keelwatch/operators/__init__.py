"""DataFrame transformations.

``timeline``, ``joins``, ``proximity``, ``ranking``, ``components`` and ``batches`` are generic
building blocks that are robust to key skew. The other modules use them to implement the vessel
analytics.

An operator that needs the size of an intermediate result, or reads one several times, runs
those jobs eagerly (see :mod:`keelwatch.sources.scratch`).
"""
