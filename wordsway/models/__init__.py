"""Train, apply, save and load text classifiers."""
