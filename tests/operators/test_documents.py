"""The malformed XML documents in this module are synthetic test data."""

from pyspark.sql import functions as F

from tallyhouse.functions.xml_values import XmlField, XmlLayout, to_element
from tallyhouse.operators.documents import explode_xml
from tallyhouse.sources.schemas import INT, TEXT
from tests.support import create_df, collect_tuples

LAYOUT = XmlLayout(
    "List",
    "Box",
    (
        XmlField("name", "@Name", TEXT),
        XmlField("count", "Count", INT),
        XmlField("unit", "Size/@Unit", TEXT),
        XmlField("width", "Size/Outer/Width", INT),
    ),
)


def explode_documents(spark, documents):
    return explode_xml(
        create_df(spark, "id int, xml string", list(enumerate(documents))),
        "xml",
        LAYOUT,
        "place",
    )


def test_each_invalid_document_yields_one_row_with_error_code(spark):
    valid_xml = '<List><Box Name="a"/></List>'
    expected_errors = {
        None: "no_content",
        "": "no_content",
        "<Other/>": "unexpected_root",
        "<list/>": "unexpected_root",
        "<Listing/>": "unexpected_root",
        "<List><Box>": "ill_formed",
        "<List><Box></box></List>": "ill_formed",
        '<List><Box Name="a" Name="b"/></List>': "ill_formed",
        '<List><Box Name="a & b"/></List>': "ill_formed",
        "<List><Box/><Note>\x01</Note></List>": "ill_formed",
        f' <?xml version="1.0"?>{valid_xml}': "ill_formed",
        f"{valid_xml}tail": "ill_formed",
        f"{valid_xml}<Other/>": "ill_formed",
        f"{valid_xml}{valid_xml}": "ill_formed",
        "<List/>": None,
        '<List Note="a>b"/>': None,
        f'\ufeff<?xml version="1.0"?>\n<!-- <Other> --><!DOCTYPE List>{valid_xml}\n<?done?><!-- end -->\n': None,
    }
    errors_df = (
        explode_documents(spark, expected_errors)
        .orderBy("id")
        .select("document_problem")
    )
    assert list(zip(expected_errors, collect_tuples(errors_df), strict=True)) == [
        (text, (error,)) for text, error in expected_errors.items()
    ]


def test_external_entities_are_never_resolved(spark, tmp_path):
    (tmp_path / "private.txt").write_text("7")
    declaration = (
        f'<!DOCTYPE List [<!ENTITY e SYSTEM "file://{tmp_path}/private.txt">]>'
    )
    exploded_df = explode_documents(
        spark, [f"{declaration}<List><Box><Count>&e;</Count></Box></List>"]
    )
    assert collect_tuples(exploded_df.select("document_problem", "count")) == [
        ("unsupported_entity", None)
    ]


def test_expands_plain_text_entities_and_flags_others_as_unsupported(spark):
    billion_laughs = "".join(
        '<!ENTITY c{} "{}">'.format(level or "", f"&c{level + 1};" * 10)
        for level in range(12)
    )
    cases = {
        ('<!ENTITY c "Acme"><!ENTITY c "Later">', '<Box Name="&c; b"/>'): (
            None,
            "Acme b",
            None,
        ),
        (
            "<!-- <!ENTITY c 'Old'> --><!ENTITY c '$1 \"&amp;&#233;\"'>",
            '<Box Name="&c;"/>',
        ): (None, '$1 "&é"', None),
        ('<!ENTITY c "4">', '<Box Name="&amp;c;"><Count>&c;2&c;</Count></Box>'): (
            None,
            "&c;",
            424,
        ),
        ('<!ENTITY c "4">', "<Box><Count><![CDATA[&c;]]></Count></Box>"): (
            None,
            None,
            None,
        ),
        ('<!ENTITY c "4">', "<Box>&c;"): ("ill_formed", None, None),
        ('<!ENTITY c "<Box/>">', "&c;"): ("unsupported_entity", None, None),
        (billion_laughs, '<Box Name="&c;"/>'): ("unsupported_entity", None, None),
    }
    exploded_df = explode_documents(
        spark,
        [
            f"<!DOCTYPE List [{declarations}]><List>{body}</List>"
            for declarations, body in cases
        ],
    )
    assert collect_tuples(
        exploded_df.orderBy("id").select("document_problem", "name", "count")
    ) == list(cases.values())


def test_extracts_fields_by_exact_path(spark):
    cases = {
        '<Box Name=" a&amp;b "><Count> 1\n</Count><Count>2</Count></Box>': (
            " a&b ",
            1,
            None,
            None,
            [],
        ),
        "<Box><Count/><Count>2</Count></Box>": (None, None, None, None, []),
        "<Box><Offer><Count>9</Count></Offer><count>8</count><Width>7</Width></Box>": (
            None,
            None,
            None,
            None,
            [],
        ),
        '<Box name="a" NAME="b"><_Name>c</_Name></Box>': (None, None, None, None, []),
        '<Box><Size/><Size Unit="cm"><Outer><Width>3</Width></Outer></Size></Box>': (
            None,
            None,
            "cm",
            3,
            [],
        ),
        "<Box><Count>1<!-- split --><![CDATA[2]]>&#51;</Count></Box>": (
            None,
            123,
            None,
            None,
            [],
        ),
        '<Box Name=""><Count>n/a</Count></Box>': ("", None, None, None, ["Count"]),
        "<Box/>": (None, None, None, None, []),
    }
    exploded_df = explode_documents(
        spark, [f"<List><box/>{''.join(cases)}<Shelf><Box/></Shelf></List>"]
    )
    actual = collect_tuples(
        exploded_df.select("place", "name", "count", "unit", "width", "bad_fields")
    )
    assert actual == [
        (position, *values) for position, values in enumerate(cases.values(), start=1)
    ]


def test_serialized_element_round_trips(spark):
    rows = [(' "a" <&>\t\n🎁 ', 1, "cm", 2), ("", None, None, None)]
    input_df = create_df(spark, "name string, count int, unit string, width int", rows)
    documents_df = input_df.select(
        F.format_string("<List>%s</List>", to_element(LAYOUT)).alias("xml")
    )
    assert (
        collect_tuples(
            explode_xml(documents_df, "xml", LAYOUT, "place").select(*input_df.columns)
        )
        == rows
    )


def test_documents_exceeding_parser_limits_are_flagged_without_failing_job(spark):
    attributes = " ".join(f'a{i}="1"' for i in range(20_000))
    documents = [
        f"<List><Box {attributes}/></List>",
        f"<List>{'<a>' * 100_000}{'</a>' * 100_000}</List>",
    ]
    documents += [f"<List><Box/>{'<a>' * 1100}{'</a>' * 1100}</List>"]
    assert (
        collect_tuples(explode_documents(spark, documents).select("document_problem"))
        == [("beyond_parser_limits",)] * 3
    )
