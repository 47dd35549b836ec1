"""A lexicon that also finds its terms with one spelling error.

The terms form a trie. For each unknown word, a Levenshtein automaton accepts everything one error
away from it, and walks the trie as long as any of its states lives. So a word meets only the
beginnings of terms that it may still become, not every term.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

#: Shorter terms and words are too often one error apart by chance.
MIN_LETTERS = 5


class Lexicon:
    """Weights of whole words and of stems, which match every longer word that begins with them.

    ``exempt`` words are known to be no misspelling of anything.
    """

    def __init__(self, words: Mapping[str, float], stems: Mapping[str, float], exempt: Iterable[str] = ()):
        self.words, self.stems, self.exempt = dict(words), dict(stems), frozenset(exempt)
        self.stem_sizes = sorted({len(stem) for stem in stems}, reverse=True)
        self.trie: dict = {}
        for word in words:
            if len(word) >= MIN_LETTERS:
                node = self.trie
                for letter in word:
                    node = node.setdefault(letter, {})
                node[""] = word

    def weight(self, word: str, misspelt: float = 0.5) -> float:
        """The weight of a lower-case word, times ``misspelt`` if it has an error; 0 if it isn't listed."""
        known = self.words.get(word, 0.0)
        for size in self.stem_sizes:
            if size < len(word):
                known = max(known, self.stems.get(word[:size], 0.0))
        if known or len(word) < MIN_LETTERS - 1 or word in self.exempt:
            return known
        return misspelt * max((self.words[term] for term in self.near(word)), default=0.0)

    def near(self, word: str) -> list[str]:
        """Terms that become ``word`` by one letter more, less or changed, or two swapped, and ``word`` itself."""
        at: dict[str, int] = {}
        for i, letter in enumerate(word):
            at[letter] = at.get(letter, 0) | 1 << i
        end = 1 << len(word)
        found = []
        # Bit i of a state: i letters of the word are read, without error, with one, or with a swap begun.
        states = [(self.trie, 1, 2, 0)]
        while states:
            node, exact, one, swapped = states.pop()
            for letter, child in node.items():
                if not letter:
                    if (exact | one) & end:
                        found.append(child)
                    continue
                here = at.get(letter, 0)
                right = (exact & here) << 1
                wrong = ((one & here) << 1) | exact | (exact << 1) | (right << 1) | ((swapped & here) << 2)
                if right | wrong:
                    states.append((child, right, wrong, exact & (here >> 1)))
        return found
