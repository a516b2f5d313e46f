import pytest

from outlay.settings import DEFAULTS, SettingsError, load_settings


@pytest.mark.parametrize(
    "changes",
    [
        {"scorecard": {"weights": {"cost": 0.5}}},
        {"risk": {"weights": {"trend": 0.0}}},
        {"negotiation": {"weights": {"spend": 0.26}}},
        {"savings": {"capture": {"base": 0.9}}},
        {"risk": {"high_from": 10}},
        {"benchmark": {"competitive_quantile": 0.8}},
        {"programmes": {"base": {"capture": "heroic"}}},
        {"programmes": {"base": {"levers": ["prcie"]}}},
        {"savings": {"minimum": 1}},
        {"savings": {"min_opportunity": "2k"}},
        {"savings": 1},
    ],
)
def test_invalid_settings_are_rejected(changes):
    with pytest.raises(SettingsError):
        DEFAULTS.override(changes)


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("settings.toml", "[scorecard.weights]\ncost = 0.4\ndelivery = 0.1\n"),
        ("settings.json", '{"scorecard": {"weights": {"cost": 0.4, "delivery": 0.1}}}'),
    ],
)
def test_settings_file_overrides_only_specified_keys(tmp_path, name, text):
    (tmp_path / name).write_text(text)
    settings = load_settings(str(tmp_path / name))
    assert settings.scorecard.weights.cost == 0.4
    assert settings.scorecard.weights.quality == DEFAULTS.scorecard.weights.quality
    assert settings.risk == DEFAULTS.risk


def test_unreadable_file_error_includes_filename(tmp_path):
    with pytest.raises(SettingsError, match="absent.toml"):
        load_settings(str(tmp_path / "absent.toml"))
