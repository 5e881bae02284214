"""Jobs that prepare text corpora for training: deduplicate, identify, scan, score and mix documents.

Every job takes a DataFrame of documents with the columns doc_id (long) and text (string), and,
where it says so, lang and source. Further columns are ignored, whatever their names. A row without
a doc_id can't be named in a result, so every job leaves such rows out.
"""
