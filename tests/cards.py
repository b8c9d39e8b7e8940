"""Small invented card records covering every card shape, built for the tests."""

from __future__ import annotations

from manaflow.schemas import BULK_CARD


def face(name, type_line=None, image=None, oracle_id=None, mana_cost="{1}", oracle_text="x",
         cmc=None, flavor_text=None, loyalty=None, power=None, toughness=None, obj="card_face"):
    return {
        "object": obj, "name": name, "mana_cost": mana_cost, "oracle_text": oracle_text,
        "cmc": cmc, "flavor_text": flavor_text, "loyalty": loyalty, "oracle_id": oracle_id,
        "power": power, "toughness": toughness, "type_line": type_line,
        "image_uris": None if image is None else {"normal": image},
    }


def card(id, name="n", set="s1", type_line="Creature — Elf", faces=None, image="img",
         oracle_id="o", parts=None, rarity="common", layout="normal", collector_number="1",
         flavor_text=None, mana_cost="{G}", oracle_text="text", cmc=1.0, set_id="set-1",
         set_name="Set One", set_type="core", power=None, toughness=None, loyalty=None,
         image_uris="default"):
    if image_uris == "default":
        image_uris = None if image is None else {"normal": image}
    return {
        "id": id, "name": name, "mana_cost": mana_cost, "oracle_text": oracle_text,
        "flavor_text": flavor_text, "artist": "a", "collector_number": collector_number,
        "power": power, "toughness": toughness, "set": set, "cmc": cmc, "oracle_id": oracle_id,
        "rarity": rarity, "layout": layout, "card_faces": faces, "image_uris": image_uris,
        "loyalty": loyalty, "type_line": type_line, "all_parts": parts, "set_id": set_id,
        "set_name": set_name, "set_type": set_type, "set_search_uri": f"search/{set}",
        "lang": "en", "released_at": "2020-01-01",
    }


def feed(spark, records):
    rows = [{f.name: r.get(f.name) for f in BULK_CARD.fields} for r in records]
    return spark.createDataFrame(rows, BULK_CARD)


def sample_cards():
    """Every shape: single-faced, flip (shared image), transform (own images),
    reversible (faces only), identical faces, three faces, empty face list."""
    return [
        card("single", type_line="Creature — Elf  Warrior", power="*", loyalty="X", cmc=0.5,
             collector_number="007"),
        card("flip", layout="flip", image="root-img", oracle_id="root-o",
             type_line="Creature — Goblin // Creature — Ogre",
             faces=[face("A", "Creature — Goblin", oracle_id="face-o"),
                    face("B", "Creature — Ogre", mana_cost="", oracle_text="")]),
        card("transform", layout="transform", image=None, oracle_id=None,
             type_line="Creature — Human // Creature — Wolf",
             faces=[face("Front", "Creature — Human", image="f1", oracle_id="fo"),
                    face("Back", "Creature — Wolf", image="f2", oracle_id="fo")],
             parts=[{"object": "related_card", "component": "combo_piece", "id": "transform"},
                    {"object": "related_card", "component": "token", "id": "nowhere"}]),
        card("reversible", layout="reversible_card", image=None, oracle_id=None, type_line=None,
             cmc=None, faces=[face("R", "Land", image="r1", oracle_id="r-o", cmc=3.0),
                              face("R", "Land — Forest", image="r2", oracle_id="r-o", cmc=3.0)]),
        card("twins", layout="art_series", image=None, type_line=None,
             faces=[face("T", "Card", image="t"), face("T", "Card", image="t"),
                    face("U", None, image="u")]),
        card("empty", layout="normal", faces=[], type_line="Instant"),
    ]
