"""Operations that prepare text corpora for training language models.

Each module holds one operator and the job that applies it to whole tables:

* :mod:`~nestflow.llm.html_text` main text of web pages, by a recurrent block labeller
* :mod:`~nestflow.llm.licenses` license notices, by MinHash bands over text windows
* :mod:`~nestflow.llm.pieces` SentencePiece encoding and decoding on a fast backend
* :mod:`~nestflow.llm.vector_search` exact top-k search, by segment statistics
* :mod:`~nestflow.llm.mixing` mixing sources to target weights, by Pareto order sampling
* :mod:`~nestflow.llm.chat` chat formatting of typed content parts
* :mod:`~nestflow.llm.simhash` near duplicates by SimHash
* :mod:`~nestflow.llm.url_filter` URL filters by rules and path templates
* :mod:`~nestflow.llm.vector_dedup` near-duplicate vectors, by an inverted multi-index
* :mod:`~nestflow.llm.language` language identification by compression
* :mod:`~nestflow.llm.vector_codes` short codes for vectors, by exact product quantisation
* :mod:`~nestflow.llm.prefix_trie` beginnings that conversations share
* :mod:`~nestflow.llm.packing` documents packed into training sequences
"""
