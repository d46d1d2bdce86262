"""Score models on MLlib: category levels, training, search, prediction, explanation."""
