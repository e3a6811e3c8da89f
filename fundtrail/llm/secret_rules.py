"""Secret detection patterns for provider-documented credential formats and for generic assignments and keys."""

from __future__ import annotations

from typing import NamedTuple


class SecretRule(NamedTuple):
    """A detection rule. Matches of the Java regex `pattern` are dropped if `group` is shorter than `min_chars`."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


SECRET_RULES = [
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("aws_session", r"\bASIA[A-Z0-9]{16}\b"),
    SecretRule("azure_storage", r"AccountKey=[A-Za-z0-9+/]{86}=="),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule(
        "github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{60,})"
    ),
    SecretRule("gitlab", r"\bglpat-[A-Za-z0-9_-]{20,}"),
    SecretRule("google_api", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("hugging_face", r"\bhf_[A-Za-z]{34}\b"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("npm", r"\bnpm_[A-Za-z0-9]{36}\b"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY(?: BLOCK)?-----[A-Za-z0-9+/=\r\n]*",
    ),
    SecretRule("pypi", r"\bpypi-AgE[A-Za-z0-9_-]{50,}"),
    SecretRule("sendgrid", r"\bSG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "slack_webhook",
        r"hooks\.slack\.com/services/T[A-Z0-9]{8,12}/B[A-Z0-9]{8,12}/[A-Za-z0-9]{24}",
    ),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("url_password", r"://[^\s:@/]{1,128}:[^\s@/]{3,256}@"),
]
