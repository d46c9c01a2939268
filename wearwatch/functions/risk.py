"""Map failure probabilities to classes, risk levels, risk bands and advice. All expressions propagate nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5
MEDIUM_RISK = 0.3
HIGH_RISK = 0.7

# Operator-facing labels and advice, each ordered from low to high risk.
LEVELS = ("BAIXO", "MÉDIO", "ALTO")
BANDS = ("low", "medium", "high")
ADVICE_TEXTS = (
    "OPERAÇÃO NORMAL: Manter monitoramento de rotina e cronograma de manutenção preventiva.",
    "MONITORAMENTO INTENSIVO: Aumentar frequência de inspeções e preparar peças de reposição.",
    "AÇÃO IMEDIATA: Parar máquina para inspeção. Verificar sistema de resfriamento e desgaste da ferramenta.",
)


def predicted_class(probability: Column) -> Column:
    """Return 1 if the failure probability exceeds the decision threshold, otherwise 0."""
    return (probability > DECISION_THRESHOLD).cast("int")


def risk_level(probability: Column) -> Column:
    """Return the risk level used by the scoring service. Boundary values fall in the higher level."""
    low, medium, high = LEVELS
    return (
        F.when(probability < MEDIUM_RISK, low)
        .when(probability < HIGH_RISK, medium)
        .when(probability.isNotNull(), high)
    )


def risk_band(probability: Column, names: tuple[str, str, str] = BANDS) -> Column:
    """Return the risk band used in reports. Boundary values fall in the lower band."""
    low, medium, high = names
    return (
        F.when(probability <= MEDIUM_RISK, low)
        .when(probability <= HIGH_RISK, medium)
        .when(probability.isNotNull(), high)
    )


def maintenance_advice(probability: Column) -> Column:
    """Return the recommended maintenance action for the probability's risk band."""
    return risk_band(probability, ADVICE_TEXTS)
