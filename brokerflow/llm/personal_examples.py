"""Labelled texts that teach which loose candidates are personal data.

All texts are made up from the templates below. They hold phone numbers without
a leading plus and disguised mail addresses, and look-alikes such as dates,
order numbers and parts of hashes. ``#`` stands for a random digit.
"""

from __future__ import annotations

import random

PHONES = ("0## #######", "0###/######", "(0##) ###-####", "(###) ###-####", "###-###-####", "### ### ####", "00## ## #######", "0##########")
ADDRESSES = ("{name} (at) {host}", "{name}(at){host}", "{name} [at] {host}", "{name}[at]{host}")
PERSONAL = (
    *(f"{before}{phone}{after}" for phone in PHONES for before in ("call ", "phone: ", "my mobile is ", "tel. ") for after in ("", " today", ", thanks")),
    *(f"{before}{address}{after}" for address in ADDRESSES for before in ("", "write to ", "mail: ", "ask ") for after in ("", " today", " please")),
)
OTHER = (
    "order ########", "order no. ##########", "invoice ####-######", "on 20##-0#-1# we met", "at 20##-0#-1# 1#:##", "until 1#.0#.20## only",
    "isbn 978-#-##-######-#", "it counts ### ### ### people", "total ########.##", "build 1#.#.####.##", "the number ########", "in ########## steps",
    "call id ########## ended", "token = \"a#########f#c\"", "key ab########cd", "hash 9c#######e1", "{name} ###########f", "sum ### ####### ###",
    "three @ #.## each", "@ {name} said", "{name}@home", "see {name} @ noon", "@{name} hello", "f(at)", "x[at] = {name}", "{name} (at) noon", "{name} [at] home",
)
NAMES = ("jane", "j.doe", "max_m", "li.wei7", "info", "anna-k")
HOSTS = ("example.com", "mail.example.org", "example.net", "post.example.co")


def labelled_texts(each: int = 1500) -> list[tuple[str, float]]:
    """``each`` texts whose candidates are personal data (1.0) and as many whose are not (0.0)."""
    rng = random.Random(1)

    def fill(template: str) -> str:
        text = template.replace("{name}", rng.choice(NAMES)).replace("{host}", rng.choice(HOSTS))
        return "".join(str(rng.randint(0, 9)) if c == "#" else c for c in text)

    return [(fill(templates[i % len(templates)]), label) for templates, label in ((PERSONAL, 1.0), (OTHER, 0.0)) for i in range(each)]
