"""Handwritten sentences with PII annotated in angle brackets. All names, addresses and numbers are fictitious."""

import re

EXPLICIT_CUE_SENTENCES = [
    "My name is <name Maria Gonzalez>.",
    "Her SSN is <id 123-45-6789>.",
    "Tel: <phone 555-123-4567>",
    "phone <phone (555) 123-4567>",
    "call me on <phone 5551234567>",
]

CONTEXT_CUE_SENTENCES = [
    "Yesterday Dr. <name Priya Raman> reviewed the scans, and <name Raman> saw nothing unusual.",
    "The parcel was left with Mrs <name Adeyemi-Clark> next door.",
    "Thanks again for your patience.\nKind regards,\n<name Tom O'Leary>",
    "Dear <name Ingrid>, we missed you on Saturday.",
    "Full name: <name Samuel T. Whitlock>\nOccupation: baker",
    "I asked him twice, and he said his name was <name Lars Eriksen>!",
    "This report was written by <name Ana Lucia Ferreira> in March.",
    "Ask Professor <name Nakamura> whether the lab is free.",
    "Bonjour, je m'appelle <name Camille Roux> et je cherche un studio.",
    "Gestern hat Frau <name Schäfer> den Vertrag unterschrieben.",
    "Hola, me llamo <name Iñigo Álvarez> y vivo en Bilbao.",
    "For refunds please contact <name Helen Marsh> before Friday.",
    "The lease, signed by <name Viktor Hale>, runs until June; <name Hale> pays monthly.",
    "hi there, my name is <name dana whitfield> and i lost my password",
    "She has lived at <address 48 Alder Grove Road> since the flood.",
    "Send the keys to <address 7 Mill Lane>, and knock twice.",
    "Billing address: <address 1520 Harbor Blvd>",
    "His social security number, <id 321-54-9876>, was printed on the envelope.",
    "Passport no. <id K4821937> expires in May.",
    "The form asks for a tax ID (<id 98-7654321>) and a signature.",
    "SSN: <id 219099999>",
    "My driver's license number is <id D12345678>, if that helps.",
    "You can reach me at <phone 555.010.7788> after six.",
    "Our phone number changed to <phone 020 7946 0321> last week.",
    "Mobile: <phone 07700 900123>\nFax: <phone 555-010-2299>",
    "If nobody answers, just call <phone 555-0147>.",
    "Text us on <phone 5550109921> and we will ring back.",
    "Telefon: <phone 030/5550123>",
    "Her cell is <phone (555) 010-4455>, but <phone 555-010-4455> goes to voicemail.",
    "I paid with my credit card <card 4000 1234 5678 9011> yesterday.",
    "Card number: <card 5100-0000-0000-0001>",
]

NON_PII_SENTENCES = [
    "Dear Customer, your order number is 4820019934.",
    "The meeting moved to Friday, 2031-04-17, in Room 12.",
    "Version 3.14.15 of the Apache License applies.",
    "They thanked the doctor. Later it rained in New Zealand.",
    "Call me at 5 if the train is late.",
    "The population grew to 1 250 000 between 1990 and 2020.",
    "St St St St St St St St St St St St",
    "Invoice no. 77120034 is still open.",
]


def parse(sentence: str) -> tuple[str, list[tuple[str, str]]]:
    """Return the text without annotation markup, and a ``(value, pii_type)`` pair for each annotation."""
    pattern = re.compile(r"<(\w+) ([^>]+)>")
    return pattern.sub(r"\2", sentence), [
        (value, pii_type) for pii_type, value in pattern.findall(sentence)
    ]
