"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator that takes DataFrames and column names:

* ``neighbours``      -- nearest vectors by cross-polytope hashing.
* ``quality``         -- quality scores from naive Bayes support vectors.
* ``simhash``         -- near-duplicate documents by SimHash and a binary trie.
* ``mixing``          -- mixing sources to target weights.
* ``lines``           -- repeated lines as per-document keep bitmaps.
* ``toxicity``        -- toxic severity by ordinal regression.
* ``language``        -- language by rank-order n-gram profiles.
* ``decontamination`` -- test items contained in documents.
* ``sharding``        -- documents cut into shards of near equal size.
* ``licenses``        -- licence notices by phrase and by set similarity.
* ``overlap``         -- documents that share most of their word shingles.
* ``divergence``      -- how sources differ in the words that they use.
* ``phrases``         -- phrases whose words stand together more often than apart.

``queries`` applies them to a folder of tables. Nothing else in the library
imports this package.
"""
