"""Synthetic training data for the PII tagger, for use when no annotated texts are available.

Corpus passages provide background text, labelled by the regex patterns. Synthetic names, addresses and numbers are
injected using typical phrases, and some are repeated without a cue to train the skip edges. Non-PII capitalised words
and numbers are injected the same way as negative examples.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain, cycle, islice

from farflung.llm.pii_patterns import Span, find_pattern_spans

# Brackets list alternatives. Generic prefixes carry no PII signal; cue suffixes may follow a keyword such as "SSN".
_GENERIC_PREFIXES = "[||||the |is |by |in |at |on |to |of |and |with |about |however, ]"
_NUMBER_CUE_SUFFIXES = "[|| number| number| no.| #][||:| is| was| -]"
# Phrases that introduce PII, one per line, each with a single slot.
_PHRASE_TEMPLATES = f"""
    [Mr|Mrs|Ms|Dr|Prof][.|] {{name}}
    [Mr|Mrs|Ms|Dr|Prof|Sr|Sra]. {{name}}
    [Miss|Professor|Doctor|Madame|Mme|Monsieur|Herr|Frau|Señor|Señora] {{name}}
    [my|my|his|her] name is {{name}}
    [my|his|her|their|whose] [||full |first |last ]name [is|was] {{name}}
    [Name|Full name|Surname|Patient|Author|Attn|Contact person]: {{name}}
    [Dear|Dear|patient|please contact|signed by|written by] {{name}}
    [Regards|Best regards|Kind regards|Sincerely|Yours truly],[ |\n]{{name}}
    [je m'appelle|mon nom est|ich heiße|mein Name ist|me llamo|mi nombre es] {{name}}
    [lives at|address:|address is|ship to|moved to] {{address}}
    {_GENERIC_PREFIXES}{{address}}
    [SSN|SSN|social security|tax id]{_NUMBER_CUE_SUFFIXES} {{id}}
    [passport|passport|tax id|national id|driver's license]{_NUMBER_CUE_SUFFIXES} {{id}}
    [phone|phone|telephone|mobile|cell|fax]{_NUMBER_CUE_SUFFIXES} {{phone}}
    [Tel|Tel|Tel.|Tel.|Phone|Fax|Telefon|Téléphone|Teléfono][|:] {{phone}}
    [call|call|text|reach|ring|dial][| me at| me on| us at| us on| her at| him on] {{phone}}
    [card|credit card|debit card|Visa|Mastercard]{_NUMBER_CUE_SUFFIXES} {{card}}
"""
# Phrases that are unambiguous even for a lowercase name, and hard negatives that introduce an ordinary word.
_PLAIN_PHRASE_TEMPLATES = """
    [Mr.|Mr|Mrs.|Mrs|Ms.|Dr.|Dr.|Prof.] {name}
    [my name is|my name is|je m'appelle|ich heiße|me llamo] {name}
"""
_PLAIN_NEGATIVE_TEMPLATES = "[|it |name |the name |file name ]is {thing}"
# Stop words that are not treated as names when lowercase.
FUNCTION_WORDS = """
    a about after all also an and are as at be because been before but by can could did do does for from had has have
    he her here him his how i if in into is it its just may me my no not now of on or our out she should so still than
    that the their them then there they this to too up us was we were what when where which who will with would you
    your au aux avec ce dans de des du elle en est et il je la le les ne nous ou par pas pour que qui sur un une vous
    aber auch auf aus bei das dem den der die ein eine er es für hat ich im ist mit nicht oder sie und von wie wir zu
    como con del el ella las los para pero por se su una y yo
""".split()
# Ordinary words that follow mentions often enough to enter the lexicon, so the model learns where lowercase names end.
_TRAILING_WORDS = "said says wrote asked agreed called came told replied today yesterday again".split()
_NEGATIVE_TEMPLATES = f"""
    {_GENERIC_PREFIXES}{{thing}}
    [is|was|est|ist|es|Note:|Title:|the file name is|powered by] {{thing}}
    [the|a] {{thing}} [License|Foundation|Act|Street|Road]
    [patient|doctor|name|author|contact|dear|miss|regards][.|?|!] {{thing}}
    Dear {{addressee}}
    {_GENERIC_PREFIXES}{{number}}
    [order|invoice|serial|part|ticket|tracking|page|version|ISBN|total|build|item]{_NUMBER_CUE_SUFFIXES} {{number}}
    [call|phone|card|text|passport][| at| in| is| me at] {{quantity}}
    [|"|ref=|commit ]{{code}}
    {_GENERIC_PREFIXES}{{amount}}
"""
_NON_PII_SLOTS = ("thing", "addressee", "number", "quantity", "amount", "code")
_ADDRESSEES = "[Customer|Valued Customer|Sir|Madam|Team|User|Reader|Friend|Friends|Colleagues|Member|Editor|All]"
_REPEAT_MENTION_RATE = 0.15
_UPPERCASE_RATE = 0.15
_RECASE_RATE = 0.2
_TRAILING_WORD_RATE = 0.3

# Number formats; 9 is a placeholder for any digit.
_NUMBER_TEMPLATES = {
    "id": "[999-99-9999|999-99-9999|999 99 9999|99-9999999|999999999|999999999|X99999999|X9999999]",
    "phone": "[999-999-9999|(999) 999-9999|999 999 9999|999.999.9999|999-9999|9999999999|9999999999|09 99 99 99 99"
    "|09999 999999|099 9999 9999|099/9999999|1-999-999-9999]",
    "card": "[9999 9999 9999 9999|9999-9999-9999-9999|9999999999999999|9999 999999 99999]",
    "number": "[999|9999|9.9.99|9999-99-99|99/99/9999|9999-9999|9 999 999|9999999|99999999|999999999|999999999"
    "|9999999999|9999999999|999999999999|9999999999999999|X99999999|999-9-99-999999-9]",
    "quantity": "[9|99|999|9999|9.99|9,999]",
}
_STREET_SUFFIXES = (
    "[Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Place|Way|Terrace]"
)
# Name formats; W is a placeholder for a capitalised word and I for an initial.
_NAME_TEMPLATES = "[W|W|W|W|W W|W W|W W|W W|W W W|W I. W|I. W|W W-W|W-W W|W I'W]"
_SPACES = "     \n"
_TRAILING_PUNCTUATION = "[|||,|,|.|!|?|;|)|:]"

# (text, PII kind) pairs; the kind is None for non-PII text.
_Segments = list[tuple[str, str | None]]


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int
) -> tuple[list[str], list[list[Span]]]:
    """Generate ``count`` texts and their spans, cycling through the passages."""
    rng = random.Random(seed)
    examples = [
        _generate_example(passage, rng)
        for passage in islice(cycle(passages or [""]), count)
    ]
    return [text for text, _ in examples], [spans for _, spans in examples]


def cue_pattern() -> str:
    """Return a regex for texts that may contain real PII, which would be learned as non-PII if used as passages."""

    def build_prefix_regex(templates: str) -> str:
        return "|".join(
            _template_to_regex(line.partition("{")[0])
            for line in _split_templates(templates)
            if "{address}" not in line
        )

    street_regex = (
        rf"[0-9] ([A-Z][a-z]+ ){{1,2}}{_template_to_regex(_STREET_SUFFIXES)}\b"
    )
    return rf"\b(?i:{build_prefix_regex(_PHRASE_TEMPLATES)})[^a-z]|\b(?i:{build_prefix_regex(_PLAIN_PHRASE_TEMPLATES)})|{street_regex}"


def _template_to_regex(template: str) -> str:
    return template.replace(".", r"\.").replace("[", "(?:").replace("]", ")")


@cache
def _split_templates(templates: str) -> list[str]:
    return re.split(r"\n +", templates.strip())


def _sample_template(template: str, rng: random.Random) -> str:
    return "".join(map(rng.choice, _parse_template(template)))


@cache
def _parse_template(template: str) -> list[list[str]]:
    return [part.split("|") for part in re.split(r"[][]", template) if part]


def _generate_example(passage: str, rng: random.Random) -> tuple[str, list[Span]]:
    segment_groups: list[_Segments] = [
        [(word, None)] for word in re.findall(r"\S+\s*", f"{passage} ")
    ]
    cased_specs = [
        (template, False)
        for template in rng.sample(_split_templates(_PHRASE_TEMPLATES), 3)
        + rng.sample(_split_templates(_NEGATIVE_TEMPLATES), 3)
    ]
    plain_template = rng.choice(
        [*_split_templates(_PLAIN_PHRASE_TEMPLATES), _PLAIN_NEGATIVE_TEMPLATES]
    )
    mentions = [
        mention
        for spec in [*cased_specs, (plain_template, True)]
        for mention in _generate_mentions(*spec, rng)
    ]
    rng.shuffle(mentions)
    # Put one mention at the start of the text, and another at the end without its trailing context.
    first, last, *others = mentions
    for mention in others:
        segment_groups.insert(rng.randint(0, len(segment_groups)), mention)
    text, injected_spans = "", []
    for segment, kind in chain(first, *segment_groups, last[:-1]):
        if kind:
            injected_spans.append(Span(len(text), len(text) + len(segment), kind))
        text += segment
    return text, injected_spans + find_pattern_spans(text)


def _generate_mentions(
    template: str, lowercase: bool, rng: random.Random
) -> Iterator[_Segments]:
    """Yield the template with its slot filled, followed by any repeat mentions of the value or part of it."""
    cue, slot, _ = re.split("[{}]", _sample_template(template, rng))
    kind = None if slot in _NON_PII_SLOTS else slot
    is_name_like = slot in ("name", "thing")
    value = (
        _random_capitalised_words(2, rng).lower()
        if lowercase
        else _generate_slot_value(slot, rng)
    )

    def add_context(prefix: str, mention: str) -> _Segments:
        left_context = rng.choice(
            (
                "",
                "",
                f"{_random_word(rng)}. ",
                f"{_random_word(rng)}. {_random_word(rng).title()} ",
            )
        )
        punctuation = _sample_template(_TRAILING_PUNCTUATION, rng)
        right_context = (
            rng.choice(_TRAILING_WORDS)
            if lowercase or rng.random() < _TRAILING_WORD_RATE
            else _random_word(rng)
        )
        if rng.random() < _TRAILING_WORD_RATE:
            right_context = f"{rng.choice(FUNCTION_WORDS)} {right_context}"
        if rng.random() < _RECASE_RATE:
            right_context += (
                f" {_random_word(rng)}. {right_context.title()} {_random_word(rng)}"
            )
        if punctuation in (".", "!", "?"):
            right_context = f"{_random_word(rng).title()} {right_context}"
        return [
            (left_context + prefix, None),
            (mention, kind),
            (punctuation, None),
            (f"{rng.choice(_SPACES)}{right_context} ", None),
        ]

    recased_cue = cue.lower() if lowercase or not is_name_like else cue
    yield add_context(rng.choice((cue, recased_cue, cue[:1].upper() + cue[1:])), value)
    for _ in range(rng.choice((0, 0, 0, 1, 1, 2, 4))):
        variant = (
            rng.choice([value, *re.findall(r"\S{3,}", value)])
            if is_name_like
            else value
        )
        if (
            is_name_like
            and variant.replace(" ", "").isalpha()
            and rng.random() < _RECASE_RATE
        ):
            variant = variant.title() if lowercase else variant.lower()
        yield add_context(
            _sample_template(_GENERIC_PREFIXES, rng),
            variant.upper() if rng.random() < _UPPERCASE_RATE else variant,
        )
    if not kind and rng.random() < _REPEAT_MENTION_RATE:
        fragment = rng.choice(
            (value, value[:2], value[:1], _sample_template(_STREET_SUFFIXES, rng))
        )
        repeated_text = (
            fragment + _sample_template("[ | |. |.\n|, ]", rng)
        ) * rng.randint(3, 12)
        heading = _random_capitalised_words(12, rng)
        yield add_context(
            "", rng.choice((repeated_text, repeated_text, heading, heading.upper()))
        )


def _generate_slot_value(slot: str, rng: random.Random) -> str:
    if slot in _NUMBER_TEMPLATES:
        return re.sub(
            "9",
            lambda _: rng.choice(string.digits),
            _sample_template(_NUMBER_TEMPLATES[slot], rng),
        )
    match slot:
        case "name":
            lengths = {"W": None, "I": 1}
            return re.sub(
                "[WI]",
                lambda placeholder: _random_word(rng).title()[
                    : lengths[placeholder[0]]
                ],
                _sample_template(_NAME_TEMPLATES, rng),
            )
        case "address":
            return f"{rng.randint(1, 10 ** rng.randint(1, 4))} {_random_capitalised_words(2, rng)} {_sample_template(_STREET_SUFFIXES, rng)}"
        case "addressee":
            return _sample_template(_ADDRESSEES, rng)
        case "amount":
            return f"{_generate_slot_value('quantity', rng)} {_random_capitalised_words(3, rng)}"
        case "code":
            return rng.randbytes(rng.randint(2, 20)).hex()
    return _random_capitalised_words(3, rng)


def _random_capitalised_words(max_words: int, rng: random.Random) -> str:
    return " ".join(_random_word(rng).title() for _ in range(rng.randint(1, max_words)))


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=6))
