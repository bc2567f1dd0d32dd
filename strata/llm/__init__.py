"""Preparing text, vectors and conversations for language-model training.

* ``quality``   - n-gram language model scores and a per-language quality limit.
* ``mixing``    - repeat rates that bring domains to target shares.
* ``toxicity``  - chained linear classifiers for harmful text.
* ``lattice``   - near-duplicate vectors by lattice hashing.
* ``simhash``   - near-duplicate texts by fingerprint distance.
* ``sharding``  - contiguous shards of equal size.
* ``chat``      - conversations as token ids with a loss mask.
* ``pieces``    - SentencePiece ids for whole texts, and back.
* ``lines``     - removal of lines that many sites share.
* ``neighbours``- nearest neighbours by inner product.
* ``hosts``     - quality rules judged by host.
* ``phrases``   - phrases that stand out in each language.
* ``alignment`` - how two tokenizers cut the same text.
* ``groups``    - shared helpers: tiles of large groups, connected components.
* ``hot_keys``, ``batches`` - joins by very frequent keys; slices of text of bounded size.
* ``queries``   - the operators applied to the stored tables.
"""
