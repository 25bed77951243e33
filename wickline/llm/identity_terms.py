"""Generate counterfactual texts by substituting identity terms."""

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

# Neutral identity terms. Terms on the same line are grammatically interchangeable.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
        "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
        "bisexual gay heterosexual homosexual lesbian nonbinary queer straight transgender",
        "bisexuals gays heterosexuals homosexuals lesbians",
        "african american arab asian black chinese european hispanic indian latino mexican white",
        "africans americans arabs asians europeans hispanics immigrants indians latinos mexicans refugees",
        "autistic blind deaf disabled elderly female male young",
        "boy girl man woman",
        "boys girls men women",
    )
)


@dataclass(frozen=True)
class IdentitySwaps:
    """Groups of interchangeable lowercase terms and the maximum number of counterfactuals per text."""

    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS
    n_variants: int = 4

    @cached_property
    def _others(self) -> dict[str, tuple[str, ...]]:
        """Map each term to the other terms in its group, in cyclic order starting from the next one."""
        return {
            term: group[i + 1 :] + group[:i]
            for group in self.terms
            if len(group) > 1
            for i, term in enumerate(group)
        }

    @property
    def regex(self) -> str:
        """A case-insensitive pattern that matches the terms as whole words."""
        return rf"(?i)\b(?:{'|'.join(map(re.escape, self._others))})\b"

    def pair(self, seed: int) -> tuple[str, str]:
        """Return two interchangeable terms, chosen deterministically from any integer seed."""
        offset, term_index = divmod(seed, len(self._others))
        term, substitutes = next(islice(self._others.items(), term_index, None))
        return term, substitutes[offset % len(substitutes)]

    def variants(self, text: str) -> list[str]:
        """Return distinct variants with each term replaced by another from its group; empty if no term matches."""

        def swap_terms(offset: int) -> str:
            def get_substitute(match: re.Match) -> str:
                substitutes = self._others.get(match[0].lower(), (match[0],))
                return substitutes[offset % len(substitutes)]

            return re.sub(self.regex, get_substitute, text)

        # Offset by the text length so that substitutes vary across texts.
        unique_variants = dict.fromkeys(
            swap_terms(len(text) + i) for i in range(self.n_variants)
        )
        return [variant for variant in unique_variants if variant != text]
