"""Which texts the fast splitters may handle: those whose characters every Unicode version classes alike."""

from __future__ import annotations

import unicodedata


class SettledCharacters:
    """Tells texts of long-assigned characters from those with code points that libraries class differently."""

    def __init__(self, unsettled: str = ""):
        self.unsettled = set(unsettled)
        self.settled: set[str] = set()

    def all_in(self, text: str) -> bool:
        new = set(text) - self.settled
        if new & self.unsettled or any(unicodedata.category(c) == "Cn" for c in new):
            return False
        self.settled |= new
        return True
