"""A weighted finite-state grammar over the words of a clause.

A clause is a string of word classes.  Small transducers rewrite it one after
another, each marking insults by what stands near them; their composition
turns ``negation other insult`` into ``negation other negated``.  A threat word
with a target after it is marked too, without any insult.  What the clause
scores is the weight of its insults, and the number of its threats, each times
the factor of its final mark.
"""

from __future__ import annotations

from dataclasses import dataclass

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

#: Words that count in a text of any language.
WORDS = {THREAT: "kill hurt destroy beat töte schlage zerstöre tuer frapper détruire matar golpear destruir"}

#: Words that count in texts of their own language only: "sin" is no negation
#: in English, nor "du" a target in French.  Those under ``OTHER`` have no
#: part in the grammar; they help to tell the language.
CONTEXT = {
    "English": {
        TARGET: "you your yours he him his she her they them their",
        NEGATION: "not no never without neither nor isn't aren't wasn't don't doesn't didn't",
        REPORT: "said says called calls wrote writes claimed claims quoted",
        OTHER: "the a an and of to in is are was it that for on with this i will be have",
    },
    "German": {
        TARGET: "du dich dir dein deine ihr euch euer er ihn ihm sie ihnen",
        NEGATION: "nicht kein keine keinen nie niemals ohne weder noch",
        REPORT: "sagte sagt nannte nennt schrieb schreibt behauptete behauptet zitierte",
        OTHER: "der die das und ein eine einen zu den mit von ist im für auf ich wird hat",
    },
    "French": {
        TARGET: "tu toi te ton ta vous votre il lui elle ils elles leur",
        NEGATION: "ne pas jamais sans aucun aucune ni",
        REPORT: "dit disait appelle appelait écrit écrivait prétend affirme cite",
        OTHER: "le la les de des du et un une à en est que pour dans je sur avec",
    },
    "Spanish": {
        TARGET: "tú tu te ti usted ustedes él ella ellos ellas vosotros",
        NEGATION: "no nunca jamás sin ningún ninguna ni tampoco",
        REPORT: "dijo dice llamó llama escribió escribe afirmó afirma citó",
        OTHER: "el la los las de del y un una en es que por para con yo se al",
    },
}

MARKS = ("plain", "aimed", "negated", "reported", "threatened", "threat")
PLAIN, AIMED, NEGATED, REPORTED, THREATENED, MENACE = MARKS
#: An insult or threat counts so many times its own weight under each mark.
FACTORS = {PLAIN: 1.0, AIMED: 2.0, NEGATED: 0.25, REPORTED: 0.5, THREATENED: 3.0, MENACE: 1.0}


@dataclass(frozen=True)
class Transducer:
    """Marks the words that follow a trigger word within ``reach`` words.

    The states count down the words left in reach; a word of the classes
    ``marked`` met in a state above 0 gets the mark.  With ``backwards`` the
    clause is read from its end, so the trigger stands after the marked word.
    """

    trigger: int
    reach: int
    mark: str
    marked: tuple[int, ...] = (INSULT,)
    backwards: bool = False

    def run(self, clause: list[tuple[int, int]], marks: dict[int, str]) -> None:
        """``clause`` has ``(position, class)`` of the classed words, in order."""
        state, last = 0, 0
        for position, kind in reversed(clause) if self.backwards else clause:
            state = max(0, state - abs(position - last))
            last = position
            if kind == self.trigger:
                state = self.reach
            elif kind in self.marked and state:
                marks[position] = self.mark


#: A threat counts if a target follows.
AT_TARGET = Transducer(TARGET, 6, MENACE, (THREAT,), backwards=True)
#: In order of composition: a later mark replaces an earlier one.
GRAMMAR = (
    Transducer(TARGET, 6, AIMED),
    Transducer(THREAT, 6, THREATENED),
    Transducer(NEGATION, 3, NEGATED, (INSULT, THREAT)),
    Transducer(REPORT, 12, REPORTED, (INSULT, THREAT)),
)


def score_clause(clause: list[tuple[int, int, float]]) -> dict[str, float]:
    """Weight by mark, from ``(position, class, weight)``; a threat at a target weighs 1."""
    classed = [(p, kind) for p, kind, _ in clause]
    marks: dict[int, str] = {}
    AT_TARGET.run(classed, marks)
    weights = dict.fromkeys(marks, 1.0) | {p: weight for p, kind, weight in clause if kind == INSULT}
    if not weights:
        return {}
    marks |= {p: PLAIN for p, kind in classed if kind == INSULT}
    for step in GRAMMAR:
        step.run(classed, marks)
    total: dict[str, float] = {}
    for position, weight in weights.items():
        total[marks[position]] = total.get(marks[position], 0.0) + weight
    return total
