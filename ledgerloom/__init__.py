"""ledgerloom: a Spark-native engine that turns messy sales and customer-master
exports into trustworthy reporting tables.

Layers:

* Bronze  - raw feeds landed unchanged, every business column as text.
* Silver  - cleaned, typed and flagged rows; every Bronze row kept, each
            classified VALID or REJECT, with tax-ID compliance kept apart.
* Gold    - the sales fact, actual-versus-target variance and the
            compliance exception list, plus report measures.

Every operator is a ``DataFrame -> DataFrame`` function built from
built-in Spark expressions, so Catalyst can prune, push down and fuse them.
"""

__version__ = "0.2.1"
