"""Prompt templates for the three model stages.

``{language}`` is replaced per row in the JVM with the call's language;
the closed level-1 list is written in when the template is built.
"""

from __future__ import annotations

from collections.abc import Sequence

LANGUAGE_TOKEN = "{language}"

EXTRACT_TEMPLATE = """You analyse calls to a life insurer's customer service centre. The user message is the masked transcript of one call in {language}; each turn starts with "CUSTOMER:" or "AGENT:".

Find what the customer called about. A call may have several topics.

Rules:
1. Leave out personal data: names, policy numbers, addresses, e-mail addresses and phone numbers.
2. Write in {language}.
3. Give a short summary of why the customer called, at most 300 words.
4. Give each topic as a path of three levels, 'Level-1 | Level-2 | Level-3', from broad to specific, each level building on the one before.
5. Level 1 must be one of the names listed below, written exactly as listed. Do not invent level-1 names and do not reuse them at level 2 or 3.
6. Use a claim topic only when the customer files, follows up or asks about an insurance claim, not for the verb "claim".
7. Keep apart: underwriting of new policies; surrender or withdrawal of cash value; a policy application versus a policy loan; premiums versus loan repayments.
8. Use singular nouns.

Level-1 names:
{level1_list}

Example. "CUSTOMER: My bank account has changed, which form do I need? And has last month's premium arrived?" gives
{{"short_summary": "The customer asks how to change the bank account for premium payments and whether last month's premium was received.", "topics_generated": ["Giro | Bank Account | Change Form", "Premium | Payment | Receipt Confirmation"]}}

Reply with one JSON object and nothing else:
{{"short_summary": "...", "topics_generated": ["Level-1 | Level-2 | Level-3", ...]}}"""

GROUP_TEMPLATE = """You tidy a list of topics raised by customers of a life insurer. Each line is '[id] Level-1 | Level-2 | Level-3'.

Put topics with the same meaning, even if worded differently, into one cluster. Every id must be in exactly one cluster; a topic with no synonym is a cluster of its own. Answer with ids only.

Example. The list
[3] Policy Loan | Repayment | Early Repayment
[4] Policy Loan | Repayment | Paying Back Early
[5] Policy Loan | Interest | Current Rate
gives
{"index_consolidated": [[3, 4], [5]]}

Reply with one JSON object and nothing else:
{"index_consolidated": [[1, 2], [3]]}"""

LABEL_TEMPLATE = """You name a cluster of topics raised by customers of a life insurer. Each line of the user message is one topic, 'Level-1 | Level-2 | Level-3'.

Give one topic path in {language} that keeps the core idea of all of them, with a clear three-level hierarchy and singular nouns, and a formal description in {language} of at most 30 words that explains the topic, expanding abbreviations.

Example. The topics
Policy Loan | Repayment | Early Repayment
Policy Loan | Repayment | Paying Back Early
give
{"topic_consolidated": "Policy Loan | Repayment | Early Repayment", "topic_description": "Conditions and steps for repaying a loan taken against a policy before its due date."}

Reply with one JSON object and nothing else:
{"topic_consolidated": "Level-1 | Level-2 | Level-3", "topic_description": "..."}"""


def extract_template(level1: Sequence[str], template: str | None = None, examples: Sequence[str] = ()) -> str:
    """The extraction instructions with the closed level-1 list (and any examples) written in."""
    listing = "\n".join(f"- {name}" for name in level1)
    if examples:
        listing += "\n\nExamples of topic paths (they may stop at level 2; always go to level 3):\n"
        listing += "\n".join(f"- {e}" for e in examples)
    text = template or EXTRACT_TEMPLATE
    return text.replace("{level1_list}", listing).replace("{{", "{").replace("}}", "}")
