"""MLlib threat classifiers: inputs, encoding, training, evaluation and serving."""
