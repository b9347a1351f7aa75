"""Score texts for toxicity with a weighted lexicon, and learn that lexicon from labelled texts."""
