"""bolspark: Spark-native data preparation and scoring for speech-transcript corpora.

The package turns raw transcript manifests, corpus exports and hub split tables
into one prepared utterance table, normalises Hindi / Hinglish / Latin text,
scores recognizer output with corpus word and character error rates, guards
post-corrections and compares runs.  Every job is a DataFrame-to-DataFrame
function that Catalyst plans; Python runs only inside Arrow-batched tasks where
no built-in expression exists (word alignment, sequence similarity).
"""

__version__ = "0.1.0"
